"""Replacement of personal data by keyed surrogates.

Detected entities are replaced by made-up ones of the same kind: digits for digits in the
same layout, names of the same gender and script, card numbers that stay valid. A
surrogate depends on a secret key and the entity, so every mention of an entity gets the
same one. Given names and surnames are entities of their own: a person keeps both with any
title or none, and a text that names a person in full has the name's later mentions on
their own replaced too. The entities of the whole corpus are checked against each other:
where two would share a surrogate, or one would equal a real entity, it is drawn again.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import secrets
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm import rows

FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Señora", "Sra", "Госпожа", "Г-жа")
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "Г-н")
OTHER_TITLES = ("Dr", "Prof")

# Syllables and endings that surrogate names are made of, by script.
SYLLABLES = {
    "latin": ("b d f g k l m n p r s t v z".split(), "a e i o u".split()),
    "cyrillic": ("б в г д з к л м н п р с т ф".split(), "а е и о у".split()),
}
GIVEN_ENDINGS = {
    ("latin", "female"): "na",
    ("latin", "male"): "ro",
    ("cyrillic", "female"): "на",
    ("cyrillic", "male"): "мир",
}
SURNAME_ENDINGS = {
    ("latin", "female"): "len",
    ("latin", "male"): "len",
    ("cyrillic", "female"): "рова",
    ("cyrillic", "male"): "ров",
}
# Common given names that are no common words; with a surname behind them they need no title.
FEMALE_NAMES = """Alice Amanda Amy Andrea Angela Anna Anne Barbara Birgit Camille Carmen Carol Carolyn Catherine
    Charlotte Christine Claudia Deborah Diana Elena Elizabeth Emily Emma Eva Hannah Heather Helen Isabel Jennifer
    Jessica Julia Karen Katherine Laura Linda Lisa Margaret Maria Marie Mary Michelle Monika Nancy Nicole Olivia
    Patricia Petra Rachel Rebecca Sabine Sandra Sarah Sharon Sophie Stephanie Susan Ursula Анна Екатерина Елена
    Ирина Мария Наталья Ольга Светлана Татьяна""".split()
MALE_NAMES = """Alexander Andreas Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher Daniel David
    Donald Edward Eric Francisco George Gregory Hans Henry Jacob James Jason Javier Jeffrey John Jonathan Joseph
    Joshua Juan Kenneth Kevin Klaus Louis Manuel Matthew Michael Nicholas Patrick Paul Peter Philippe Pierre Raymond
    Richard Robert Ronald Ryan Samuel Stephen Steven Thomas Timothy Tobias William Wolfgang Александр Алексей
    Владимир Дмитрий Иван Михаил Николай Сергей""".split()
GENDERS = {n.casefold(): "female" for n in FEMALE_NAMES} | {n.casefold(): "male" for n in MALE_NAMES}

_TITLES = "|".join(map(re.escape, FEMALE_TITLES + MALE_TITLES + OTHER_TITLES))
_GIVEN = "|".join(FEMALE_NAMES + MALE_NAMES)
_NAME = r"(?=[^\W\d_a-zа-я])[^\W\d_]+(?:-[^\W\d_]+)?"
PATTERNS = {
    "email": r"[\w.+-]*\w@\w[\w-]*(?:\.\w[\w-]*)+",
    "secret": r"(?<![^\W_])(?=[A-Za-z]*\d)[0-9A-Fa-f]{32,}(?![0-9A-Za-z])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"(?<![\d-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\d-])",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    r"|(?<![\w+])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?![\w-])",
    "name": rf"(?<!\w)(?:(?:{_TITLES})\.? {_NAME}(?: {_NAME})?|(?:{_GIVEN}) {_NAME})",
}
_ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
# Every pattern needs one of these; most texts have none and are not searched further.
_HINT = re.compile(rf"@|\d\.?\d|[0-9A-Fa-f]{{32}}|(?<!\w)(?:(?:{_TITLES})\.?|{_GIVEN}) ")
_TITLE = re.compile(rf"({_TITLES})\.? ")
_WORD = re.compile(rf"(?<!\w){_NAME}")


class Entity(NamedTuple):
    kind: str
    value: str


def canonical(kind: str, mention: str) -> str:
    """The form that all mentions of one entity share, names excepted."""
    return re.sub(r"\D", "", mention) if kind in ("card", "phone") else mention.lower()


def gender_of(name: str, title: str | None = None) -> str:
    """By the list of names, else by the title, else by the name's ending."""
    if name.casefold() in GENDERS:
        return GENDERS[name.casefold()]
    if title in FEMALE_TITLES or title in MALE_TITLES:
        return "female" if title in FEMALE_TITLES else "male"
    return "female" if name.casefold().endswith(("a", "а", "я")) else "male"


def _names(text: str, start: int, end: int) -> Iterator[tuple[int, int, Entity]]:
    """The given name and surname of a full mention; a single word is a surname unless it is listed."""
    title = _TITLE.match(text, start, end)
    words = list(_WORD.finditer(text, title.end() if title else start, end))
    for place, word in enumerate(words):
        name = word[0].casefold()
        if place == 0 and (len(words) > 1 or name in GENDERS):
            yield *word.span(), Entity("given name", f"{gender_of(name, title and title[1])}:{name}")
        else:
            yield *word.span(), Entity("surname", name)


def spans(text: str) -> Iterator[tuple[int, int, Entity]]:
    """Where each entity of a text stands. Digits in the layout of a card need a valid check digit."""
    for match in _ENTITY.finditer(text):
        kind = match.lastgroup
        if kind == "name":
            yield from _names(text, *match.span())
        elif kind != "card" or _luhn(canonical(kind, match[0])) == 0:
            yield *match.span(), Entity(kind, canonical(kind, match[0]))


def _luhn(digits: str) -> int:
    odd = [int(d) for d in digits[-1::-2]]
    even = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(odd) + sum(even)) % 10


def surrogate(entity: Entity, key: str, attempt: int = 0) -> str:
    """The canonical form of the entity's stand-in."""
    message = f"{entity.kind}\0{entity.value}\0{attempt}".encode()
    draw = int.from_bytes(hmac.new(key.encode(), message, hashlib.sha512).digest())

    def pick(options: int) -> int:
        nonlocal draw
        draw, choice = divmod(draw, options)
        return choice

    if entity.kind == "ip":
        return ".".join(str(1 + pick(254)) for _ in range(4))
    if entity.kind in ("given name", "surname"):
        gender, _, name = entity.value.rpartition(":")
        script = "cyrillic" if re.search(r"[Ѐ-ӿ]", name) else "latin"
        endings = GIVEN_ENDINGS if gender else SURNAME_ENDINGS
        ending = endings[script, gender or gender_of(name)]
        consonants, vowels = SYLLABLES[script]
        parts = ["".join(consonants[pick(len(consonants))] + vowels[pick(5)] for _ in range(4)) + ending for _ in name.split("-")]
        return f"{gender}:{'-'.join(parts)}" if gender else "-".join(parts)
    value, tail = entity.value, ""
    if entity.kind == "email":
        value, tail = value.split("@", 1)[0], f"@mail{pick(100_000)}.example.net"
    fixed = 1 if entity.kind == "phone" else 0
    letters = "abcdef" if entity.kind == "secret" else "abcdefghijklmnopqrstuvwxyz"
    made = value[:fixed] + "".join(
        str(pick(10)) if c.isdigit() else letters[pick(len(letters))] if c.isalpha() else c
        for c in value[fixed:]
    )
    if entity.kind == "card" and _luhn(value) == 0:
        made = next(made[:-1] + d for d in "0123456789" if _luhn(made[:-1] + d) == 0)
    return made + tail


def render(kind: str, mention: str, stand_in: str) -> str:
    """``stand_in`` in the layout of ``mention``."""
    if kind in ("card", "phone"):
        digits = iter(stand_in)
        return re.sub(r"\d", lambda _: next(digits), mention)
    if kind in ("given name", "surname"):
        stand_in = stand_in.rpartition(":")[2].title()
    return stand_in.upper() if mention.isupper() else stand_in


def mentions(text: str | None) -> set[Entity]:
    if not text or not _HINT.search(text):
        return set()
    return {entity for _, _, entity in spans(text)}


def rewrite(text: str, stand_ins: dict[Entity, str]) -> str:
    """``text`` with its entities replaced, and with them single words that repeat one of its names."""
    names = {value.rpartition(":")[2]: made for (kind, value), made in sorted(stand_ins.items()) if kind in ("given name", "surname")}

    def rest(part: str) -> str:
        return _WORD.sub(lambda w: render("surname", w[0], names.get(w[0].casefold(), "")) or w[0], part) if names else part

    done, at = [], 0
    for start, end, entity in spans(text):
        done += [rest(text[at:start]), render(entity.kind, text[start:end], stand_ins[entity])]
        at = end
    return "".join([*done, rest(text[at:])])


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(i, *e) for i, t in enumerate(batch.column("text").to_pylist()) for e in sorted(mentions(t))]
        at, kinds, values = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("key").take(pa.array(at, pa.int64())),
                pa.array(kinds, pa.string()),
                pa.array(values, pa.string()),
            ],
            names=["key", "kind", "value"],
        )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind, value, stand_in`` for distinct ``entities(kind, value)``, without collisions."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [surrogate(Entity(r["kind"], r["value"]), key, r["attempt"]) for r in batch.to_pylist()]
            yield batch.append_column("stand_in", pa.array(made, pa.string()))

    schema = "kind string, value string, attempt int, stand_in string"
    pending = entities.withColumn("attempt", F.lit(0))
    first = Window.partitionBy("kind", "stand_in").orderBy("attempt", "value")
    real = entities.select("kind", F.col("value").alias("stand_in"), F.lit(True).alias("real"))
    while True:
        drawn = pending.mapInArrow(draw, schema).withColumn("place", F.row_number().over(first))
        drawn = rows.cut(drawn.join(real, ["kind", "stand_in"], "left"), "kind", "value")
        clash = (F.col("place") > 1) | F.col("real").isNotNull()
        if drawn.where(clash).isEmpty():
            return drawn.select("kind", "value", "stand_in")
        pending = drawn.select("kind", "value", (F.col("attempt") + clash.cast("int")).alias("attempt"))


def replace_entities(
    docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id, text, n_entities, kinds``.

    ``text`` has every detected entity replaced; texts without one are returned as they
    are, null as null. ``n_entities`` counts distinct entities. Repeated rows are treated
    alike. An empty table gives an empty result; other columns are ignored.
    """
    rows.share_package(docs.sparkSession)
    keyed = docs.select(rows.row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    found = keyed.mapInArrow(
        _found, keyed.select("key", F.lit("").alias("kind"), F.lit("").alias("value")).schema
    ).distinct()
    found = rows.cut(found, "key")
    stand_ins = assign_surrogates(found.select("kind", "value").distinct(), key)
    per_text = (
        found.join(stand_ins, ["kind", "value"])
        .groupBy("key")
        .agg(F.collect_list(F.struct("kind", "value", "stand_in")).alias("entities"))
    )

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, known in enumerate(batch.column("entities").to_pylist()):
                if known:
                    names = {Entity(e["kind"], e["value"]): e["stand_in"] for e in known}
                    texts[i] = rewrite(texts[i], names)
            kept = batch.drop_columns(["text"])
            yield kept.append_column("text", pa.array(texts, pa.string()))

    joined = keyed.join(per_text.hint("shuffle_hash"), "key", "left")
    schema = joined.select("key", "entities", "text").schema
    return joined.mapInArrow(replaced, schema).select(
        F.col("key.id").alias("id"),
        "text",
        F.coalesce(F.size("entities"), F.lit(0)).alias("n_entities"),
        F.coalesce(F.array_sort(F.array_distinct("entities.kind")), F.array().cast("array<string>")).alias(
            "kinds"
        ),
    )


def private_data_surrogates(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Every document with its personal data replaced.

    Without ``key`` a random one is used, and a second run gives other surrogates.
    """
    replaced = replace_entities(rows.documents(spark, data_dir), key or secrets.token_hex())
    return replaced.withColumnRenamed("id", "doc_id")

"""Operators that prepare large text corpora for language-model training.

Each module holds one operator with a general interface (frames in, frames out) and
the job that applies it to a folder of tables: exact and near-duplicate removal,
personal-data surrogates, source mixing, token counting and encoding, sharding and
language identification.
"""

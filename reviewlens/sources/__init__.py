"""Readers and writers: table folders, the JSON Lines feed, the lexicon, metric files."""

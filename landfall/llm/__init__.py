"""Operators that turn a crawled corpus into language-model training data.

Every operator takes and returns DataFrames, reads whole tables and whole
texts, and keeps what it must remember between steps in tables under the
session's shared checkpoint folder.  ``corpus_pipeline`` at the top of the
repository chains five of them.
"""

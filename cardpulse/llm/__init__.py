"""Operators that prepare text corpora for language-model training.

Near-duplicate and repeated-text removal, benchmark decontamination, URL and quality
filters, token counts, sequence packing, a content-addressed web archive and exact
vector search. Each module holds one operator and the job that applies it to a folder
of tables; ``corpus_pipeline.py`` at the top of the repository chains five of them.
"""

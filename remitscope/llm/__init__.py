"""Operators that prepare a text corpus for training language models.

========================  =====================================================================
:mod:`.main_text`         Web page main content extraction using line-block distribution
:mod:`.language`          Language identification using sparse logistic regression
:mod:`.lines`             Detection of line blocks seen in earlier documents (patience diff)
:mod:`.substrings`        Exact duplicate substring detection using fixed-block anchors
:mod:`.jaccard`           Near-duplicate text detection using MinHash LSH banding
:mod:`.range_join`        Near-duplicate embedding detection using an exact pivot-based join
:mod:`.neighbours`        Nearest-neighbour embedding search (stable projections, kd-tree)
:mod:`.scoring`           Text likelihood scoring using a small self-attention model
:mod:`.mixing`            Training data ordering according to per-source weight schedules
:mod:`.packing`           Fixed-length token sequence packing using best-fit decreasing
========================  =====================================================================

:mod:`.queries` applies each operator to a directory of tables, and ``corpus_pipeline.py`` chains
five of them. Nothing else in the library depends on this package.
"""

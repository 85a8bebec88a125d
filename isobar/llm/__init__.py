"""Corpus preparation for language-model training, as Spark jobs.

Each module holds one operator over a table of documents: ``sharding``,
``simhash``, ``quality_model``, ``language``, ``mixing``, ``bpe``,
``token_totals``, ``winnowing``, ``line_dedup`` and ``quality_rules``.
``queries`` applies each of them to a folder of tables.
"""

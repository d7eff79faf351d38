"""Preparing text corpora for language-model training.

Each module holds one operator over a ``documents`` (or ``conversations``)
DataFrame and a ``run_*`` job that applies it to a table folder:

* ``bpe``            -- byte-pair encoding and decoding through a distinct-word table
* ``license_scan``   -- licence notices by diagonal voting of word pairs
* ``toxicity``       -- weakly supervised toxicity classifier
* ``topk_search``    -- exact BM25 top-k, blocks of queries against blocks of documents
* ``token_counts``   -- token counts through a digest cache
* ``decontaminate``  -- benchmark passages found by winnowed fingerprints
* ``line_dedup``     -- repeated lines removed with levelled runs of line hashes
* ``language_model`` -- hashed maximum-entropy model, trained and scored in Spark
* ``simhash_dedup``  -- near-duplicates by meeting Hamming balls
* ``chat_format``    -- conversations as one training example per reply

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# What runs in Python workers is shipped with the job: executors need the
# libraries it uses, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

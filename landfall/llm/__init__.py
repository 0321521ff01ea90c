"""Operators for preparing language-model training text.

Each module holds one operator as functions over DataFrames, and the query that applies
it to a whole ``documents`` table:

* ``language``       - language identification, words first, character n-grams behind them
* ``pieces``         - SentencePiece encoding and decoding of texts of any length
* ``personal_data``  - personal-data spans by weak supervision, and masking them
* ``token_counts``   - exact token counts of texts and of their prefixes
* ``fingerprints``   - MinHash signatures and near-duplicate classes
* ``simhash``        - SimHash fingerprints and their near-duplicate components
* ``repeats``        - removal of passages repeated from earlier documents
* ``quality_model``  - factorisation machine for text quality
* ``quality_rules``  - learned decision list over text statistics
* ``mixing``         - apportioning a corpus to target source weights
* ``copies``         - exact copies by an exchange of compressed fingerprints
* ``divergence``     - how the sources of each language differ in their terms
* ``alignment``      - groups of tokens by which two tokenizers cover the same bytes

Text is processed in Arrow batches; ``arrays`` holds the shared NumPy helpers.
"""

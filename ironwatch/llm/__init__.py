"""Preparing text corpora for language-model training.

Each module holds one operator over a frame of documents, vectors or pages, and the job that applies it to the
``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels`` tables of a folder:

    simhash        near-duplicate documents by 64-bit fingerprints
    topk           exact nearest vectors by inner product
    token_records  token ids in checksummed binary record files with an offset index
    licenses       licence detection by TF-IDF similarity, inherited down a folder tree
    toxicity       convolutional classifier for toxic text
    mixing         document rates that bring a corpus to target domain weights
    line_chunks    removal of multi-line passages repeated across documents
    wrappers       main text of web pages by wrapper inference per host
    decontaminate  passages of benchmark items inside documents
    quality        text quality from trusted positives and unlabelled text
"""

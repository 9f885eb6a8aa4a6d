"""Preparation of text corpora for training language models.

Deduplication, scans, scoring, mixing, packing and formatting of documents,
each as a Spark job over a table of texts. Ids are integers and unique; null
texts count as empty unless a job says otherwise. Extra columns are ignored.
"""

"""Preparing text corpora for training language models.

Each module holds one operator on DataFrames of documents, web pages or
conversations; ``jobs`` applies them to a folder of tables.
"""

from keyflow.functions.workers import run_in_workers

run_in_workers(__name__)

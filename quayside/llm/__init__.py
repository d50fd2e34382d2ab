"""Operators that prepare text corpora for training language models.

Every module holds one operator; ``queries`` holds the jobs that apply them to
stored tables. Operators take a DataFrame and column names and read no paths.
"""

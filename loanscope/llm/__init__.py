"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents and returns a DataFrame.  The
functions of :mod:`loanscope.llm.queries` run them over a folder of tables.
"""

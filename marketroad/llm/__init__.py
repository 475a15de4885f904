"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames and reads only the columns it is
told to, so extra columns of any name pass by untouched.
"""

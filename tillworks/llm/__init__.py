"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. It requires sentencepiece and xxhash in
addition to PySpark, numpy, pandas and pyarrow.
"""

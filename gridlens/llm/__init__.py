"""Operators that prepare text for language-model training, each written as Spark jobs over a table of documents."""

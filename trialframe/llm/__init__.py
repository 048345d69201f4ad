"""Operations for preparing text corpora and embedding tables for model training.

Every operator takes and returns DataFrames, keeps all rows unless dropping them is its job,
and states in its docstring what it does with nulls, empty texts and repeated rows.
``queries`` applies each operator with production settings to its table.
"""

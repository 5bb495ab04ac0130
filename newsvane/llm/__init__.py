"""Text corpus preprocessing for language model training.

Each operator takes DataFrames and returns a DataFrame; ``jobs`` applies them to a directory of
tables. Unless its docstring says otherwise, an operator

* reads the columns ``doc_id`` (an integer) and ``text``, and treats null text as empty;
* preserves all input rows (including duplicates) and columns, and adds its output columns,
  which replace input columns of the same name;
* returns empty output for empty input, and processes text of any length without truncation.

Words and n-grams are compared by 64-bit hashes. Nothing outside this package depends on it.
"""

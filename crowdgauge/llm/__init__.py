"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with a bigint `doc_id` and a string `text`, and returns it
with result columns added. Unless an operator documents otherwise:

- Other columns pass through. A result column overwrites an input column of the same name.
- Null text is treated as empty, and long texts are never truncated.
- Duplicate rows get the same result, and an empty input gives an empty result with the same schema.
- Intermediate results are written to the shared checkpoint directory, so losing an executor only requires
  rerunning its in-flight tasks.
"""

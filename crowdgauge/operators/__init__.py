"""DataFrame operators that are independent of the source warehouse.

Unless an operator takes a `key` or a `time`, it reads the user from `user_id` and the timestamp from `received_at`.
`by` always specifies additional grouping columns.
"""

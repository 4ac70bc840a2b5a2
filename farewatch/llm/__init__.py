"""Training-text operators: filter, deduplicate, clean, format and pack text.

Each module holds one operator as a DataFrame transform; ``queries`` holds the
ready-made jobs ``(spark, folder) -> DataFrame`` over named tables.
"""

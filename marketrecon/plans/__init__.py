"""Named queries over an input folder of exports, and the batch jobs built from them.

Every query is a function ``(spark, input_dir) -> DataFrame`` that reads the exports it
needs and returns a lazy plan; nothing runs until the caller acts on the result, except
where a small, bounded lookup is needed to shape the plan (the category list of the
cross-tab).
"""

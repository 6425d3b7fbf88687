"""lineworks: line-oriented batch and streaming text jobs on Apache Spark.

Subpackages:

* ``functions``: column expressions (line and token splitting, strict
  integers, path predicates, codec names, decompression);
* ``sources``: file listings, key/value and delimited records, real files;
* ``operators``: counts, sums, exclusive-or folds, range layouts, sketches;
* ``sinks``: key/value text, routed folders, compressed text, SequenceFile
  and MapFile;
* ``plans``: the jobs and queries, over stored tables or real folders;
* ``streaming``: Structured Streaming versions with restartable results.
"""

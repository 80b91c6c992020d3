"""tablescope: exploratory batch and streaming analytics on record tables and text, on Spark.

Subpackages:

* ``functions`` - column expressions: strict parsers, tokenizer, row helpers;
* ``sources`` - table readers, CSV/text/Parquet files, shared scratch folders;
* ``operators`` - DataFrame-in, DataFrame-out building blocks;
* ``plans`` - the named analyses over the epidemic tables;
* ``streaming`` - Structured Streaming jobs and their changelog sink.

``python -m tablescope --help`` lists the analyses that run by name.
"""

__version__ = "0.1.0"

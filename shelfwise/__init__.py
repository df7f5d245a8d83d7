"""shelfwise: skew-aware analytics of a digital library's shelves on PySpark.

Subpackages:

* ``sources``   readers of the input tables (catalog lines, crawl log, book files)
* ``functions`` column expressions (text, HTML links, mirror URLs)
* ``operators`` DataFrame-to-DataFrame building blocks (TF-IDF, search, packing, placement)
* ``plans``     queries and jobs over a folder of tables, each ``fn(spark, tables_dir)``
* ``streaming`` resumable streaming jobs over arriving table files
"""

__version__ = "0.1.0"

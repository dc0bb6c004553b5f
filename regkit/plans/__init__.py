"""Jobs over a folder of catalog tables.

Every public function here takes ``(spark, tables_dir)``, reads the tables it needs
from ``tables_dir`` and returns a DataFrame; the jobs that publish files write them
under a new folder in the shared folder named by ``spark.checkpoint.dir``.
"""

"""Healthcare jobs of the bronze, silver and gold layers.

Pure functions take and return DataFrames; functions ending in ``_job``
take ``(spark, data_dir)``, read the raw tables stored in ``data_dir`` and
return the job's result.
"""

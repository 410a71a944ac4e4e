"""End-to-end jobs. Each takes ``(spark, data_dir)``, reads the catalog
tables it needs from ``data_dir`` and returns its result as a DataFrame;
jobs that publish tables write them under the shared output folder
(see ``fleetspark.sources.storage``)."""

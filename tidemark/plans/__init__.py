"""Named jobs over a folder of tables. Each public job takes ``(spark, tables_dir)`` and
returns a DataFrame; parameters have the platform's defaults and can be overridden."""

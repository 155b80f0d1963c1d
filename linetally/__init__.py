"""Sales and access-log report jobs as PySpark DataFrame plans.

* `linetally.functions` - column expressions that read fields from raw lines;
* `linetally.sources` - line sources, typed tables and report files;
* `linetally.operators` - table operators the jobs are composed of;
* `linetally.plans` - the batch jobs, from DataFrames to DataFrames or files;
* `linetally.streaming` - the same totals kept current while files arrive;
* `linetally.warehouse` - each job over a folder of parquet tables.
"""

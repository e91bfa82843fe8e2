"""boletim: a school-records lakehouse on Spark.

Raw spreadsheet and system exports are landed in bronze, cleaned and typed
into silver, reduced to gold pass/fail tables and published to a JDBC
warehouse, with reports, quality checks and streaming upkeep on the way.
All work is expressed with the DataFrame and SQL APIs.
"""

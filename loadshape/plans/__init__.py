"""Jobs: each reads the input tables from a folder, runs operators and returns or writes tables.

Every job takes ``(spark, folder)`` where ``folder`` holds one
``<table>.parquet`` per input table; tables a job must publish are written
under the session's shared checkpoint folder (see ``loadshape.session``).
"""

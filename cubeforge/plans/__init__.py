"""Ready-made jobs over the source tables in one folder.

Every function here takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns a DataFrame; jobs that write put their output under
the session's shared checkpoint folder and return what they wrote, read back.
"""

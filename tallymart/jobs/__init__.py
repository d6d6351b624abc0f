"""Batch jobs that load, refresh and export the warehouse.

Jobs take a ``Warehouse``. Most also have a wrapper with the signature
``(spark, folder, target=None)`` that runs the job end to end from a directory of extracts, using a
scratch warehouse unless ``target`` is given.
"""

"""lantern: Spark jobs for a taxi-trip warehouse, a trip document store and a sensor event stream.

Subpackages:

* :mod:`lantern.functions` - column expressions (time guards, variant reads, text forms, distance)
* :mod:`lantern.sources` - readers, landing, catalog declaration, clustered layout, upsert and sinks
* :mod:`lantern.operators` - DataFrame-in, DataFrame-out transforms and the rule layer
* :mod:`lantern.streaming` - Structured Streaming sources, sinks and the sensor stream job
* :mod:`lantern.plans` - whole jobs taking a session and the folder of raw tables
"""

"""aewatch: adverse-event risk analytics on clinical notes, as Spark DataFrame jobs."""

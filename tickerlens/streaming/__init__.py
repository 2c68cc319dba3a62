"""Structured Streaming jobs built from the batch operators.

Every job reads a folder of landed files as a stream with a declared
schema, keeps its progress in a checkpoint folder, and writes through an
exactly-once file sink (or ``foreachBatch`` with idempotent writes), so a
stopped job resumes where it left off and a restart adds nothing twice.
Brokers are not required: a topic is modelled as a folder of ``key,
value`` rows, and the same code runs against Kafka by swapping the
source and sink formats (see ``sources`` below).
"""

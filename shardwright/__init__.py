"""Spark jobs that turn captured images into class-balanced TFRecord training shards.

The four main jobs run in sequence: :mod:`~shardwright.plans.convert`,
:mod:`~shardwright.plans.pack`, :mod:`~shardwright.plans.split` and :mod:`~shardwright.plans.merge`.
"""

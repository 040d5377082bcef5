"""Redshift estimators as Spark ML stages: ``fit`` on a labelled table, ``transform`` any catalog or stream."""

"""Tallyhouse: a sales warehouse on Spark, with nightly loads, change data capture (CDC), audits and reports."""

"""ddlharvest: warehouse inventory and definition extraction on Apache Spark.

Start with `ddlharvest.plans.flows` (runs that append to a history),
`ddlharvest.jobs` (every query over a folder of snapshot tables) and
`ddlharvest.sources` (readers and the history store).
"""

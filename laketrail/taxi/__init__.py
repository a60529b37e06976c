"""The worked example: taxi trip feeds, their cleaning job, the layered
bronze/silver/gold pipeline, the versioned green table and reports."""

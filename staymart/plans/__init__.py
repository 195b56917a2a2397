"""The jobs of the pipeline, as functions from DataFrames to DataFrames."""

"""Models trained with Spark ML on features that Spark derives from the lake."""

"""Models of gauge behaviour. Features are built with DataFrames and models are trained with Spark ML."""

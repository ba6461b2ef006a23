"""Goal and outcome models, trained with Spark MLlib."""

"""Row-level column expressions that run entirely within Spark's generated code."""

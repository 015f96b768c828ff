"""Ready-made jobs: each takes (spark, data_dir), reads the tables it needs from
``data_dir`` and returns the result DataFrame (lazily, where no write is needed).
"""

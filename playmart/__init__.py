"""playmart: a Spark warehouse and analytics library for music-streaming activity logs.

It loads JSON activity logs and a JSON song catalog into typed staging tables,
builds a star schema (a song-play fact with user, song, artist and time
dimensions) stored as bucketed, sorted Parquet, checks it, and runs listening
reports, batch and streaming, all as Spark DataFrame plans.
"""

"""League analytics implemented as DataFrame transformations.

They accept the raw tables as stored, including exact duplicates, and separate leagues by
``league_id``, so one job can process any number of leagues.
"""

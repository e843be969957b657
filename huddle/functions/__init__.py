"""Column expressions shared by the jobs: vocabularies, text keys, parsing and peer scores."""

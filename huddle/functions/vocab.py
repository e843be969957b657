"""Fixed vocabularies of the football domain.

These values define the data model (team codes and position groups) and must stay exactly as
written for results to agree with the published rules of the lake.
"""

# Team code aliases: relocated franchises first, then vendor spellings.
TEAM_ALIASES = {
    "LAR": "LA",
    "OAK": "LV",
    "SD": "LAC",
    "STL": "LA",
    "JAC": "JAX",
    "ARZ": "ARI",
    "BLT": "BAL",
    "CLV": "CLE",
    "HST": "HOU",
    "SL": "LA",
}

# Franchise codes that belong to a relocated (inactive) franchise.
RELOCATED_CODES = ["LAR", "OAK", "SD", "STL"]

# Position groups used to tell namesakes apart during identity resolution.
# Codes not listed map to themselves; a missing position maps to ''.
RESOLVER_GROUPS = {
    "QB": "QB",
    "RB": "RB", "HB": "RB", "FB": "RB",
    "WR": "WR",
    "TE": "TE",
    "OT": "OL", "OG": "OL", "C": "OL", "G": "OL", "T": "OL", "OL": "OL",
    "DE": "DL", "DT": "DL", "NT": "DL", "DL": "DL",
    "LB": "LB", "ILB": "LB", "OLB": "LB", "MLB": "LB",
    "CB": "DB", "S": "DB", "FS": "DB", "SS": "DB", "DB": "DB",
    "K": "K", "P": "P", "LS": "LS",
}

# Position groups for athletic peer comparison; anything else is UNK.
ATHLETIC_GROUPS = {
    "QB": "QB",
    "RB": "RB", "HB": "RB", "FB": "RB",
    "WR": "WR",
    "TE": "TE",
    "OT": "OL", "OG": "OL", "C": "OL", "G": "OL", "T": "OL", "OL": "OL",
    "DE": "EDGE", "OLB": "EDGE",
    "DT": "IDL", "NT": "IDL", "DL": "IDL",
    "LB": "LB", "ILB": "LB", "MLB": "LB",
    "CB": "CB",
    "S": "S", "FS": "S", "SS": "S", "DB": "S",
    "K": "SPEC", "P": "SPEC", "LS": "SPEC",
}

# Position groups for durability peer comparison; as the athletic map, but safeties are DB.
DURABILITY_GROUPS = {
    "QB": "QB",
    "RB": "RB", "HB": "RB", "FB": "RB",
    "WR": "WR",
    "TE": "TE",
    "OT": "OL", "OG": "OL", "C": "OL", "G": "OL", "T": "OL", "OL": "OL",
    "DE": "EDGE", "OLB": "EDGE",
    "DT": "IDL", "NT": "IDL", "DL": "IDL",
    "LB": "LB", "ILB": "LB", "MLB": "LB",
    "CB": "CB",
    "S": "DB", "FS": "DB", "SS": "DB", "DB": "DB",
    "K": "SPEC", "P": "SPEC", "LS": "SPEC",
}

# Generational suffixes removed from names before matching.
NAME_SUFFIXES = ["jr", "sr", "ii", "iii", "iv", "v"]

# Injury report statuses that count as an injury event (exact text).
INJURY_STATUSES = ["Out", "Doubtful", "Questionable"]

# Athletic scores a leaderboard may rank by.
ATHLETIC_METRICS = ["speed_score", "agility_score", "burst_score", "strength_score", "size_score"]

# Regular-season marker in game_type / season_type columns.
REGULAR_SEASON = "REG"

# Games in a regular season, used for the availability rate.
SEASON_GAMES = 17

"""roomrank: Elo ratings for competitors placed in ranked four-team rooms, on Spark.

The package reads staged tournament results and rosters (or extracts them from
stored results-site pages), rebuilds each room of four, turns placings into
pairwise outcomes, folds Elo updates round by round and tournament by
tournament across many independent pools, and publishes leaderboards,
histories and audits as ordinary DataFrames.

Layout:

* ``functions``  - Column expressions (Elo formulas, text parsing).
* ``sources``    - readers and writers of the staged and stored tables.
* ``operators``  - DataFrame transforms (rooms, priors, the rating fold, page extraction).
* ``plans``      - whole jobs taking ``(spark, data_dir)`` and returning a DataFrame.
* ``streaming``  - Structured Streaming jobs over arriving results and page fetches.
"""

DEFAULT_INIT_ELO = 1500.0
DEFAULT_K = 32.0
DEFAULT_DIVISOR = 400.0
DEFAULT_NUM_ROUNDS = 5

# The two anonymous speaker names results sites use for teams without names.
PLACEHOLDER_SPEAKERS = ("speaker 1", "speaker 2")

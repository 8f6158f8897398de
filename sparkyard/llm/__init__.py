"""Training-data preparation at corpus scale: deduplication, decontamination,
quality scoring, source mixing, tokenised output, personal data, chat
formatting and nearest-neighbour search.

Each module holds one operator on DataFrames and, below it, the job that
applies it to a folder of tables. Nothing else in the library imports this
subpackage.
"""

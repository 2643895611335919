"""Preparing language-model training data from raw text tables.

Each module holds one operator over DataFrames: quality classification,
exact and near duplicate removal, source mixing, sampling towards a target,
benchmark decontamination, packing, token counting, language-model scoring,
chat formatting, embedding comparison and dataset manifests.
``queries`` holds the ready-made jobs over the tables of a data folder.
"""

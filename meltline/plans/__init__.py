"""Logical plans of the plant jobs: spines, feature blocks, the feature matrix, audits and explorations.

Every function here takes DataFrames (usually a ``PlantTables``) and returns a lazy DataFrame.
"""

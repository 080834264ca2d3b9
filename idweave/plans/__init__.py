"""Business logic for patient data. Every function takes and returns DataFrames."""

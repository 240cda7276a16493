"""The student feed: active students in the listed programs, exported as a quoted CSV file."""

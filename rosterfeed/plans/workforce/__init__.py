"""The workforce feed: a tab-separated export of current job holders and their contact details."""

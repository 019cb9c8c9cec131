"""DataFrame-to-DataFrame operators: cleaning, typing, keys, appends, scans."""

"""DataFrame operators: integrity masks, sequences, paging, keyed tables, hierarchies, traceback, rules, vectors."""

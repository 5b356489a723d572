"""Graph analysis of actors who appear in shows together.

Every job runs on *credits*, the edges of the bipartite show-actor graph, and propagates values from
actors to shows and back. None builds the full co-star graph, which is quadratic in cast size.
"""

"""DataFrame-to-DataFrame operators: TF-IDF, search scoring, packing, placement, links, ordinals."""

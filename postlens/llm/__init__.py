"""Jobs that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``queries``
applies them to the landed ``documents`` and ``pages`` tables.
"""

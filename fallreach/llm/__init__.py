"""Prepare text for language-model training: filter, deduplicate, count, mix and pack it.

Document operators read an integer `doc_id` and a `text` column, and treat null text as empty. They
select their input columns first, so other columns cannot cause name collisions.
"""

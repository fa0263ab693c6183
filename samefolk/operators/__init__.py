"""DataFrame transformations for record linkage.

A record has an ``origin`` (the party or dataset that supplied it), an ``id`` and match columns.
``scope`` lists the columns, such as the linkage, on which two records must agree to be compared.
"""

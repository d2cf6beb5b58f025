"""DataFrame transformations that can be called directly or through `DataFrame.transform`.

An argument named `weather` has the stored table schema. It may contain duplicates, null dates and
implausible values. Duplicates are counted individually unless an operator documents otherwise.
NaN is treated as null.
"""

"""Reports on the catalogue.

A manually edited warehouse can contain duplicate rows and links. Unless stated otherwise, reports
count distinct shows and treat a name with multiple ids as a single dimension member.
"""

"""Two hand-written sets of party records with known matches. All test data is synthetic."""

from samefolk.runtime.frames import create_params_df

COLUMNS = ["first name", "last.name", "street", "town", "job"]

# Columns: party, id, entity and five attributes. Six records per party, with spelling variants.
SPELLINGS = """
1,0,1,John,Smith,Oak,Athens,baker
1,1,2,Mary,McDonald,Elm,Patras,nurse
1,2,3,Peter,Brown,Pine,Volos,pilot
1,3,4,Anna,White,Cedar,Larissa,clerk
1,4,5,Nick,Green,Birch,Chania,judge
1,5,6,Helen,Black,Maple,Rhodes,vet
2,0,1,John,Smyth,Oak,Athens,baker
2,1,2,Marie,MacDonald,Elm,Patra,nurse
2,2,3,Peter,Brown,Pine,Volos,pilot
2,3,4,Anna,White,Willow,Corfu,clerk
2,4,7,George,Gray,Ash,Sparta,miner
2,5,8,Irene,Stone,Fir,Delphi,tailor
3,0,1,Jon,Smith,Oak,Athens,cook
3,1,3,Peter,Brown,Pine,Kavala,pilot
3,2,5,Nick,Green,Birch,Chania,judge
3,3,7,George,Grey,Ash,Sparta,miner
3,4,9,Lucy,Hall,Yew,Thebes,dancer
3,5,10,Omar,King,Lime,Xanthi,welder
"""

# Key collisions from nulls and separators, duplicates, a transitive match, and an unmatched party.
EDGE_CASES = """
1,0,1,ann,,,n4,n5
2,0,2,ann,,,m4,m5
1,1,3,p1,p2,,,
2,1,4,q1,q2,,,
1,2,5,x_y,z,w,d4,d5
2,2,6,x,y_z,w,e4,e5
1,3,7,s,,t,f4,f5
2,3,8,,s,t,g4,g5
1,4,9,u1,u2,u3,u4,u5
1,5,9,u1,u2,u3,u4,u5
1,6,10,c1,c2,c3,h4,h5
2,6,10,c1,c2,c3,c4,c5
3,6,10,i1,i2,c3,c4,c5
1,7,11,t1,t2,t3,j4,j5
1,8,12,t1,t2,t3,k4,k5
2,7,12,t1,t2,t3,l4,l5
3,7,13,t1,t2,t3,o4,o5
1,9,14,Bob,Ray,Kent,r4,r5
2,9,14,bob,ray,kent,r4,r5
4,0,15,z1,z2,z3,z4,z5
"""


def tables(spark, csv_text: str) -> dict:
    """Return a DataFrame per party, with the columns ``number``, ``entity`` and ``COLUMNS``."""
    rows = [[value or None for value in line.split(",")] for line in csv_text.split()]
    schema = ", ".join(f"`{name}` string" for name in ["number", "entity", *COLUMNS])
    return {
        int(party): create_params_df(
            spark, [row[1:] for row in rows if row[0] == party], schema
        )
        for party in sorted({row[0] for row in rows})
    }

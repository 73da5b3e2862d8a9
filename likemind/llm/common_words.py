"""The most common words of five or more letters in Python library documentation."""

COMMON_WORDS = """
ability about above absolute abstract accept acceptable accepted accepts access accessed accessible accessing accessor
according account accuracy accurate achieve across action active actual actually adapted added adding addition
additional additionally address addresses adjacent adjust adjusted advanced affect affects after again against aggregate
aggregated agreed ahead algorithm algorithms alias aliases align aligned alignment allocated allow allowed allowing
allows almost along alpha already alter alternate alternative alternatively although always ambiguous among amount
analogous analysis animal annotation annotations another anything anyway apache appear appears append appended appending
applicable application applied applies apply applying approach appropriate approximate approximately arbitrarily
arbitrary archive argument arguments arithmetic around array arrays arrow asarray ascending assert assertion assertions
assign assigned assigning assignment assignments associated assume assumed assumes assuming astype attach attached
attempt attempted attempting attempts attribute attributes attrs authentication automatic automatically available
average avoid avoided avoids aware backed backend background backing backward backwards based basename basic basically
basis batch batches because become becomes before begin beginning behave behaves behavior behaviour behind being belong
belongs below better between beyond binary blank block blocks boolean booleans bottom bound boundaries boundary bounds
branch break breaking breaks broadcast broadcasting broken buffer buffers build builder building builds built builtin
bytes cache cached caches caching calculate calculated calculates calculating calculation calculations callable
callables callback called caller calling calls candidate candidates cannot canonical capture captured capturing careful
cartesian cases casted casting casts catch catching categorical categoricals categories category caught cause caused
causes causing cells center certain chain chained change changed changes changing character characters chars check
checked checker checking checkpoint checks child children choice choices choose choosing chosen chunk chunked chunks
chunksize circular class classes classic clean cleanup clear client close closed closest closing codes coefficient
coefficients coerce coerced coercion collect collected collecting collection collections collects color colors column
columns combination combinations combine combined combines combining comes comma command commands comment comments
commit common commonly compare compared comparing comparison comparisons compat compatibility compatible compile
compiled complete completely complex component components compress compressed compression computation compute computed
computes computing concat concatenate concatenated concatenation concrete concurrent condition conditional conditions
config configuration configure configured conflict conflicting conflicts conform confusing connect connection
consecutive consider considered considering consist consistency consistent consists console constant constants
constraint constraints construct constructed constructing construction constructor constructs consume consumed contain
contained container containing contains content contents context contextlib contiguous continue continuous contributor
control controlled controls convenience convenient convention conversion conversions convert converted converter
converters convertible converting converts coordinate coordinates copied copies copying copyright correct correctly
correctness correlation correspond corresponding corresponds could count counted counter counting counts cover coverage
covered covers create created creates creating creation cross ctypes cumulative current currently custom cycle cython
database dataclass dataclasses dataframe dataset datasets datatype dates datetime datetimes dealing debug debugging
decide decimal decimals decision declare declared decode decoded decoding decorated decorator decreasing default
defaults defer define defined defines defining definition definitions degree degrees delete deleted deliberately
delimited delimiter delta denotes dense depend dependencies dependency dependent depending depends deprecate deprecated
deprecation depth derivative derived descending describe described describes describing description descriptor designed
desired despite destination detailed details detect detected determine determined determines determining deterministic
development deviation device diagonal dictionaries dictionary dicts differ difference differences different differently
differs digest digits dimension dimensional dimensions direct direction directly directories directory dirname disable
disabled disables disabling disallow disallowed discard discarding discrete discussion dispatch display displayed
distance distinct distinguish distribute distributed distribution distributions divide division divisor docstring
docstrings doctests document documentation documented documents doing domain double download downloaded downstream
drawing drawn draws drive dropped dropping drops dtype dtypes dummy duplicate duplicated duplicates duration during
dynamic dynamically earlier early easier easily edges editable effect effectively efficiency efficient efficiently
either element elements elementwise ellipsis embedded emitted empty enable enabled enables enabling encode encoded
encoding encountered ending enforce enforced engine enough ensure ensures ensuring entire entirely entries entry
environment epoch equal equality equals equation equivalent error errors escape escaped especially essentially estimate
estimated estimation estimator evaluate evaluated evaluates evaluating evaluation evenly event events eventually every
everything exact exactly example examples exceed exceeded exceeds excel except exception exceptions exclude excluded
excludes excluding executable execute executed executing execution exist existing exists expand expanded expanding
expect expected expects expensive experimental explanation explicit explicitly exponential expose exposed express
expressed expression expressions extend extended extends extension extensions external extra extract extracted extras
factor factory failed failing fails failure failures fallback falling falls false faster feature features fetch fewer
field fields figure filename filenames files filesystem filled filling filter filtered filtering filters final finally
finding finds finish finished finite first fitting fixed fixture fixtures flags flatten flattened flexible float
floating floats floor fname folder follow followed following follows footer force forced forces format formats formatted
formatter formatting formed forms forward forwarded found foundation fraction fractional fractions fragment frame frames
frequencies frequency fresh front fully function functionality functions functools further future garbage general
generally generate generated generates generating generation generator generic getting given gives giving global globs
going governing graph greater group groupby grouped grouping groups guarantee guaranteed guess guide handle handled
handler handlers handles handling happen happens hashable hashes having header headers height helper helpful helps hence
hierarchical higher highest highlight hints histogram holding holds hooks horizontal hours however hypothesis ideally
identical identifier identifiers identify identifying identity ignore ignored ignores ignoring illegal imaginary
immediately immutable implement implementation implementations implemented implementing implements implicit implicitly
implies import important imported importing imports impossible improve improved include included includes including
inclusive incompatible incorrect incorrectly increase increases increasing increment indent indentation independent
index indexed indexer indexers indexes indexing indicate indicated indicates indicating indicator indices individual
inexact infer inference inferred inferring infinite infinity information inherit inherited inherits initial
initialization initialize initialized initially inner inplace input inputs insert inserted inserting insertion inside
inspect install installation installed instance instances instantiate instantiated instead integer integers integral
integration intended intentionally interactive interchange interface intermediate internal internally internals
interpolation interpret interpretation interpreted interpreter intersection interval intervals introduced invalid
inverse invocations invoke invoked involved isolated issue issues items itemsize iterable iterate iterated iterating
iteration iterations iterator itertools itself joined keeping keeps kernel keyed keyword keywords kinds klass known
knows kwarg kwargs label labeled labels lambda language large larger largest later latest latter layout lazily leading
leads learn least leave leaves leaving legacy length lengths letter level levels lexer libraries library license
licensed likely limit limitations limited limits linear lineno lines linked links linux listed lists literal little
loaded loading loads local locally locals located location locations logger logging logic logical longer looking looks
lookup lower lowercase lowest machine magic mainly maintain major makes making manage managed manager manually mapped
mapper mapping mappings marked marker markers marks match matched matches matching matplotlib matrix matter maximum
maybe meaning meaningful means meant mechanism median member members memory merge merged message messages metadata
method methods microseconds middle might milliseconds mimic minimal minimize minimum minor minute minutes mismatch
mismatched missing mixed mixin model models modes modification modified modifies modify modifying module modules moment
monotonically month mostly moved moving multiple multiplication multiply mutate mutually naive named names namespace
native natural nature ndarray ndarrays nearest necessarily necessary needed needs negative neither nested network never
newer newline newlines newly nodes nonzero normal normalization normalize normalized normally notes nothing notice nrows
nullable nulls number numbers numeric numerical numpy object objects observation observations observed obtain obtained
obtaining occur occurred occurrence occurrences occurs offset offsets often older omitted opaque opened opening operand
operands operate operates operating operation operations operator operators optimization optimize optimized option
optional optionally options order ordered ordering origin original originally other others otherwise outer outfile
output outputs outside overflow overhead overlap overlapping overload overridden override overrides overriding overwrite
package packages padded padding pairs pandas parallel param parameter parameters parametrized params parent parquet
parse parsed parser parses parsing partial partially particular particularly partition partitioned partitioning
partitions parts passed passes passing patch pathlib paths pattern patterns people percentage percentile perform
performance performant performed performing performs perhaps period periods permissions permitted phase physical pickle
pickled pinned place placed places plain platform platforms please plotting plugin plugins point pointer pointing points
polynomial populate populated portion position positional positions positive possibility possible possibly potential
potentially power powers practice precedence precise precision predicate prefer preferred prefix prepare prepend
presence present preserve preserved preserves preserving pretty prevent prevents previous previously primarily primitive
principle print printed printing prints prior priority private probabilities probability probably problem problems
process processed processes processing produce produced produces producing product products profile program progress
project projects propagate proper properly properties property protocol provide provided provider provides providing
proxies proxy public purely purpose purposes putting pyarrow pytest python qualified quantile quantiles query quickly
quite quote quotes raise raised raises raising random randomly range ranges rather ratio ravel reach reached readable
reader reading reads really reason reasonable reasons receive received recent recognize recognized recommend recommended
reconstruct record recorded records recurse recursion recursive recursively reduce reduced reduces reduction redundant
refer reference referenced references referred refers reflected regarding regardless regex register registered registry
regression regular reject related relationship relative release relevant relies remain remainder remaining remains
remote remove removed removes removing rename renamed render rendered rendering reorder repeat repeated repeating
repeats replace replaced replacement replaces replacing report reported reporting reports repository represent
representable representation representations represented representing represents request requested requests require
required requirement requirements requires reserved reset reshape resolution resolve resolved resolver resource
resources respect respective response responsible restore restriction result resultant resulting results retain retries
retrieve retrieved retry return returned returning returns reuse reverse reversed rewrite right rights robust rolling
roughly round rounded rounding routine rules runner running runtime safely sample sampled samples sampling satisfied
satisfies satisfy saved saving scalar scalars scale scaled scaling schema scheme schemes scope score script search
searching second seconds section seems segment segments select selected selecting selection selector selects semantics
sending sense sensitive sentinel separate separated separately separator sequence sequences serialize serialized series
server session setting settings setup setuptools several shallow shape shapes share shared sharing shift shifted
shifting short shortcut shorter should showing shown shows shrink shrinking shutil signal signature signatures signed
significant silence silently similar similarly simple simpler simplify simply since single singleton singular situation
situations sizes skipped skipping slice sliced slices slicing slightly slower small smaller smallest socket software
solution solve something sometimes somewhat sorted sorting source sources space spaced spaces spans sparse special
specialized specific specifically specification specified specifier specifiers specifies specify specifying speed split
splits splitting square squeeze stable stack stacked standard start started starting starts state stateful statement
statements static statistical statistics stats status stderr stdlib stdout steps still stopped storage store stored
stores storing strategy stream streaming streams strict strictly string strings strip stripped struct structure
structured style styles subclass subclasses subject subprocess subsequent subset substitute substitution subtract
subtype success successful successfully suffix suffixes suitable suite summary supplied supply support supported
supporting supports supposed suppress switch symbol symbolic symmetric syntax system systems table tables taken takes
taking target tasks technically tempfile template temporarily temporary terminal terms tested testing tests textwrap
their themselves there therefore these thing things think third those though thought thread threading threads three
threshold through throw thrown throws timedelta timeout times timestamp timestamps timezone title together token tokens
tolerance tools total towards trace traceback track tracking trailing transform transformation transformations
transformed transforming transforms translate transpose transposed treat treated treating treats tricky tried tries
trigger trimmed truncate truncated trust truth trying tuple tuples turned turns twice typed types typical typically
typing tzinfo ufunc ufuncs unable unary unbounded unchanged unconditionally undefined under underlying understand
unexpected unfortunately unicode uniform union unique uniques units unknown unless unlike unlikely unnecessary unpack
unpacked unset unsigned unspecified unsupported until unused unwrap update updated updates updating upgrade upper
upstream usable usage useful users using usual usually utilities utility utils valid validate validated validates
validation value values variable variables variance variant variants varies various varying vector vectorized vectors
vendored verbose verbosity verify version versions vertical views virtual visible wants warning warnings weight weighted
weights weird whatever whenever where whereas whether which while whitespace whole whose width window windows within
without words workaround worker working works worth would wrapped wrapper wrappers wrapping wraps writable write writer
writes writing written wrong years yield yielding yields zeros
""".split()
